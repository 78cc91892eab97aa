"""Jobs that wire operators into layers, batches and named queries."""
