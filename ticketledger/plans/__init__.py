"""Warehouse jobs: staging, entities, bookings, invoice lines, rates, fact, reports."""
