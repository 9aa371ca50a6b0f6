"""Jobs over one data folder: each takes (spark, folder) and returns a DataFrame.

The functions read the stored tables, stage the parsed documents once, and
compose the operators of ``cfdiflow.operators``.
"""
