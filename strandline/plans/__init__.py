"""Jobs over a folder of input tables.

Each public function takes ``(spark, folder)`` -- the folder holding the
``<table>.parquet`` inputs -- and returns a DataFrame.  Jobs that persist
their results write them under the session's shared folder (see
:func:`strandline.session.run_dir`), or under ``out`` when given, and return
the result read back from what they wrote.
"""
