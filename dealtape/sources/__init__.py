"""Readers for landed tables and streams, and decoders that turn messages into envelopes."""
