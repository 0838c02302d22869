"""Job orchestration: pipelines from export files to the dashboard, and the streaming job registry."""
