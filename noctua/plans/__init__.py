"""Jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the Parquet tables ``ticket_landing``,
``send_audit``, ``outage_reports`` and ``geography``. Jobs that write tables
take their names from :class:`noctua.config.NocConfig`.
"""
