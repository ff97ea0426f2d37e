"""Batch jobs, which wire sources, operators and outputs together.

Every job takes a session and the folder of its inputs, and returns its result as a DataFrame.
A job that stores something also takes `output_dir`. Without it the outputs go to a scratch folder
that lasts as long as the application.
"""
