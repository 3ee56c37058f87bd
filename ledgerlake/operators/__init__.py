"""DataFrame -> DataFrame transforms: conversion, metrics, quality, calendar, messages, files."""
