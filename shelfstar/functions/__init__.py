"""Column-expression builders: text trimming, number parsing, category
hierarchy and exact metrics. Everything here returns `Column` objects that stay
inside Spark's code-generated expressions; nothing calls back into Python."""
