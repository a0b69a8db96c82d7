"""Ranking, grading and sorting of students' class scores."""
