"""End-to-end jobs that read, transform and write, with one function of
``(spark, tables_dir)`` per report or load for running over a folder of tables."""
