"""Jobs over the stored tables: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding one ``<table>.parquet`` per table.
"""
