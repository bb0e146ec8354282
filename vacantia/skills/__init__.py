"""Text search and analysis of job qualifications."""
