"""Readers and writers for the jobs' inputs and outputs."""
