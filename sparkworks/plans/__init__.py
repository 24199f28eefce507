"""Named jobs: each binds operators to the input tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that also
write files put them in a fresh folder under the session's checkpoint folder
unless an output path is given.
"""
