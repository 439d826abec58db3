"""Warehouse jobs and analyses composed from the operators."""
