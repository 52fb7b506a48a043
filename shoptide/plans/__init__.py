"""Jobs and reports, organized by subject area.

Each module exposes a job in up to three forms: a DataFrame transformation, a ``start_``
function that runs it as a restartable streaming query in a warehouse, and a function taking
``(spark, data_dir)`` that runs it over full tables and returns the result. The ``.sql`` file of
the same name is an independent reference implementation used by the tests.
"""
