"""Row and table operators: cleaning rules, numbering, period comparisons, aggregates."""
