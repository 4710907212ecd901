"""Relational building blocks shared by the jobs: joins, ranking, graph labels."""
