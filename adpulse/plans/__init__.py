"""End-to-end jobs and named reports.

Every public function here takes ``(spark, base)`` where ``base`` is the
folder holding the input tables, and returns a DataFrame.
"""
