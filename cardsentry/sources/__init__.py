"""Readers, decoders and writers for the transaction and alarm topics and the alarm history."""
