"""Readers for the warehouse's inputs: topic tables, rule tables, page accesses."""
