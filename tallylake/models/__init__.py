"""Models trained on sales line items."""
