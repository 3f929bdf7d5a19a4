"""Whole jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that persist tables or models write them under the shared work folder
(see :mod:`trailcast.session`).
"""
