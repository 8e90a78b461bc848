"""Readers, writers and persistent tables.

Writes go to a hidden staging directory that is renamed into place on completion. Replaced data is
retained: the only files ever deleted are temporary tables and superseded table versions written by
the same run.
"""
