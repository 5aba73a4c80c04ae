"""Reports on the ticket log and the network measurements around each ticket."""
