"""PII detection and redaction using validated patterns, plus a character-level tagger for what they miss."""
