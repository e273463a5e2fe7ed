"""Named reports and jobs: each reads the source tables of a folder and returns or writes DataFrames."""
