"""Parse arbitrary telemetry channels independently, so an unexpected schema in one does not affect the others."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column
from roadtally.functions.numbers import parse_reading
from roadtally.functions.payloads import parse_json, tag_json_scalars


def parse_channel_map(message: ColumnOrName) -> Column:
    """Parse a message into a map of channel name to text, or null if it has no channels. Keys may be duplicated."""
    return parse_json(
        tag_json_scalars(message), "struct<Parameter: map<string, string>>"
    )["Parameter"]


def get_last_channel_text(channels: ColumnOrName, name: str) -> Column:
    """Look up a channel in a `parse_channel_map` result. As for all JSON here, duplicate keys use the last value."""
    matches = F.filter(F.map_entries(channels), lambda entry: entry["key"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def get_first_sample(channel_text: ColumnOrName) -> Column:
    """Return the `Value` of a channel's first sample, or null if the channel does not have that structure."""
    return F.get_json_object(channel_text, "$[0].Value")


def sample_number(sample: ColumnOrName) -> Column:
    """Parse a `get_first_sample` result as a double.

    Accepts an unquoted number of any size or a quoted plain decimal, and returns null otherwise.
    """
    sample = as_column(sample)
    quoted = parse_reading(F.substr(sample, F.lit(2)))
    return F.when(sample.startswith(":"), quoted).when(
        sample.rlike(r"\A[-0-9]"), sample.try_cast("double")
    )
