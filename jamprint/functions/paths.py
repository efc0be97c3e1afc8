"""Extract metadata from file paths of the form ``feed/district/[folder/]name``."""


def file_name(path: str) -> str:
    """Return the last path segment."""
    return f"substring_index({path}, '/', -1)"


def is_csv(path: str) -> str:
    """Check whether the file has a ``.csv`` extension, ignoring case."""
    return rf"(substring({path}, -4) RLIKE r'(?i)\.csv')"


def is_hidden(path: str) -> str:
    """Check whether Spark's file sources skip the path due to a hidden file or directory name."""
    return rf"({path} RLIKE r'/(\.|_[^/=]*(/|$))|\._COPYING_(/|$)')"


def district(path: str) -> str:
    """Return the second path segment, or an empty string if there is none."""
    return f"split_part({path}, '/', 2)"


def stamp(path: str) -> str:
    """Extract the timestamp (first 14 consecutive digits) from the basename, or an empty string."""
    return rf"regexp_extract({file_name(path)}, r'\d{{14}}', 0)"


def stamp_hour(timestamp_str: str) -> str:
    """Extract the integer hour without validation or time zone conversion; null for empty input."""
    return f"if({timestamp_str} = '', NULL, try_cast(substring({timestamp_str}, 9, 2) AS INT))"
