"""Typed readers for the tables the library works on."""
