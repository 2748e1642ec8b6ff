"""General-purpose DataFrame operators that stay parallel under key skew.

These operators contain no housing logic. They replace Spark idioms that process a whole group
in a single task: windows over a large group, exact percentiles and ``collect_list``.
"""
