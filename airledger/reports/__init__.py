"""Reports on revenue, receivables, usage, plans and notifications."""
