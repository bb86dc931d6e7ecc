"""Scans: named input tables, tracker fetches, workbooks, pages and stores."""
