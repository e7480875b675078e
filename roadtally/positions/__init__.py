"""The position feed: one JSON record per GPS point, in each subscriber's configured layout."""
