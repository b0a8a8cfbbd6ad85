"""Brake performance pipeline: decode binary brake event frames and score each trailer."""
