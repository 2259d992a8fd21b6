"""The two end-to-end verification jobs and their runners."""
