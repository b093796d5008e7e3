"""Relational building blocks: integrity rules, keys, changes, graphs, intervals."""
