"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Jobs read ``offer_history``, ``result_pages``, ``postal_codes`` and
``search_keys`` as Parquet datasets under the given folder.  Jobs that write
take an output folder; when none is given they write under a new folder inside
the session's shared checkpoint folder and return what they read back.
"""
