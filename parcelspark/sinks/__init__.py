"""Sinks: files written by executors (images, XLSX workbooks) with manifests."""
