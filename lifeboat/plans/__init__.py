"""Passenger jobs: each wires the generic operators together for one question.

Every job takes ``(spark, data_dir)``, reads the manifest tables from
``data_dir`` and returns a DataFrame. Jobs that persist results write them
under the session workspace (:mod:`lifeboat.workspace`).
"""
