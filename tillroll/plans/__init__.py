"""Writing jobs: the stored tables (``warehouse``) and the loads and sinks built on them (``loads``)."""
