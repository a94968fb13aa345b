"""Publish warehouse data to analysts, individual churches and consumers of form submissions."""
