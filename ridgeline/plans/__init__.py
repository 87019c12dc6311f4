"""Jobs of the form (spark, table_dir, **options) -> DataFrame over the impression and message tables."""
