"""Column expressions for parsing FIX, STV and XML payloads and their field values."""
