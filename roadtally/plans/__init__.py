"""The standard jobs, ready to run: each takes a session and the input tables, and returns its result.

A job that writes does so in a new run folder under `output`, or in a scratch folder if none is given.
"""
