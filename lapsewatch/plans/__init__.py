"""Pipeline jobs that read tables, apply the library's transformations and write the results."""
