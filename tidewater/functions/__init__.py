"""Column expressions: time parsing, JSON text, headers, sentiment, wire framing."""
