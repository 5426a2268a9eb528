"""Replace personally identifiable information (PII) in text with realistic surrogates."""
