"""DataFrame -> DataFrame operators over entity x period panels."""
