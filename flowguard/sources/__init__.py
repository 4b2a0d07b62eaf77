"""Readers and writers: flow CSV files, pcap captures and the alert table."""
