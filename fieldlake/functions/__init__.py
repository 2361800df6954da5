"""Column expressions: text, dates, JSON, XML and geometry."""
