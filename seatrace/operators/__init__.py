"""DataFrame operators: decoding, fleets, series, correlation and models."""
