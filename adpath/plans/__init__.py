"""End-to-end plans: the attribution pipeline, its reports and the batch job.

Functions named after a report take ``(spark, data_dir)``, load the tables of
that folder and return the report as a lazy DataFrame.
"""
