"""DataFrame-to-DataFrame operators: cleansing, star schema, marts, measures."""
