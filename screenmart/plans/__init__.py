"""Batch jobs that compose operators to process the screening data, from CSV ingestion to reports."""
