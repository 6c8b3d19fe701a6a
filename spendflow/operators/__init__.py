"""DataFrame-to-DataFrame operators shared by the layers and the reports."""
