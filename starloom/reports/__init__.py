"""Reports on sales, receivables and customers."""
