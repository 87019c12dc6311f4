"""Column expressions: label, epoch-millisecond times, ages, hours, log buckets, vocabulary lookups, one-hot."""
