"""Preparing text for language-model training: filters, deduplication,
decontamination, scoring, mixing and formatting, each as a Spark job.

Modules take DataFrames and return DataFrames; the functions that end a module
read their tables from a folder and run the job over all rows.
"""
