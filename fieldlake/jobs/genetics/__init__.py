"""Fish genotypes: spreadsheets, instrument reports, quality checks and population analyses."""
