"""DataFrame transformations. They depend on column roles, but not on table names or paths."""
