"""Readers of hosted data set files and writers of marked copies, logs and reports."""
