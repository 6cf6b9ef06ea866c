"""Composed jobs: one function per report or table, each taking (spark, tables folder)."""
