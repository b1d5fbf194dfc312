"""Readers and writers at the edges of the jobs: table folders, lake tables, JDBC."""

from .tables import CatalogTables, SourceTables, read_source
from .lake import insert_into_table, overwrite_table, read_table
from .keyed import KeyedTable
from .jdbc import JdbcTables, jdbc_bounds, read_jdbc_table
from .releases import Releases

__all__ = ["CatalogTables", "SourceTables", "read_source", "insert_into_table",
           "overwrite_table", "read_table", "KeyedTable", "Releases", "JdbcTables",
           "jdbc_bounds", "read_jdbc_table"]
