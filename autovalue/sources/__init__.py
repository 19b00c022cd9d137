"""Reading inputs and publishing results."""

from autovalue.sources.tables import JdbcDatabase, ParquetFolder, TableSource, read_table
from autovalue.sources.csv import export_csv, read_csv_table, read_requests_csv
from autovalue.sources.targets import FileTarget, JdbcTarget, Publication, Target

__all__ = [
    "TableSource",
    "ParquetFolder",
    "JdbcDatabase",
    "read_table",
    "export_csv",
    "read_csv_table",
    "read_requests_csv",
    "Target",
    "FileTarget",
    "JdbcTarget",
    "Publication",
]
