"""DataFrame transformations that do not depend on storage paths or write tables.

Input datasets:

lines
    Raw snapshot lines: the five snapshot columns as strings, ``file_path`` and ``arrived_at``.
readings
    Lines with an integer ``id``, a UTC capture timestamp ``datatime_ts`` and a finite ``weight``.
listing
    One row per raw file: ``file_path``, ``size_bytes`` and ``arrived_at``.
documents
    One row per raw file, with its full contents in ``csv_text``.
locations
    One row per ``id`` with its longitude ``Coordx`` and latitude ``Coordy``.
profiles
    One row per ``id`` with a ``traffic_HH`` column per local hour.
clustered
    Profiles with a ``cluster_id``.
"""
