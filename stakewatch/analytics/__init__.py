"""Reports, audits and estimates for the risk desk, built on the operators."""
