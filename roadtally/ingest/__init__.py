"""Parse raw payloads into typed rows.

Parsing never fails and never drops input. A rejected row has its reason in `error` and the offending
bytes or text in `payload`; both are null for a valid row.
"""
