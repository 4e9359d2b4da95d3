"""Predefined queries over a directory of exported tables, each a function of (spark, data_dir).

Plans never modify their input. Plans that write data use a fresh workspace and return the data
read back from it. Plans with an exact result have a DuckDB reference query alongside them, and
the tests compare the two.
"""
